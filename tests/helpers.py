import datetime
import math


def norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6) + 0.0
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of(records):
    return sorted((tuple(norm(v) for v in r) for r in records), key=repr)


def assert_same_rows(left, right):
    a, b = rows_of(left), rows_of(right)
    assert len(a) == len(b), (len(a), len(b))
    assert a == b
