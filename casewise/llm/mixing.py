"""A mix of sources with exact word budgets.

Every source has a weight, and the sources share the words of the mix by weight.
Documents get a random place within their source by a hash of their id; a running
total over that order, taken in all partitions at once, says where the source's
budget ends.  A budget beyond the source's size starts over from its first
document, up to ``most_epochs`` times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewise.operators.ordering import running_totals


def count_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_budget(sizes: list[int], weights: list[float], most_epochs: int) -> list[float]:
    """Share the sum of ``sizes`` by weight; what exceeds ``most_epochs`` sizes is shared again by the others."""
    targets = [0.0] * len(sizes)
    open_ = [i for i, size in enumerate(sizes) if size]
    left = float(sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * unit > most_epochs * sizes[i]]
        for i in full or open_:
            targets[i] = float(most_epochs * sizes[i]) if full else weights[i] * unit
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in full] if full else []
    return targets


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most_epochs: int = 3, seed: int = 11,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                row_col: str | None = None) -> DataFrame:
    """How much of every document a weighted mix of the sources takes.

    Sources in order of their code points, null last, have ``weights`` in turn.
    The mix has as many words as ``docs``.  Returns ``id_col``, ``size`` (words),
    ``source`` (null is a source), ``source_size``, ``target`` (words the mix wants
    of the source) and ``taken`` (words it takes of the document, repeats
    counted).  The document on which a budget ends is taken in part, so each
    source gives its target to the word.  The list of sources must be small, as
    anyone's who sets weights for them; their documents may be any number.
    Documents of repeated ids are ordered by size, then by ``row_col`` if given: a
    unique key of the rows, which is returned too.
    """
    keys = [row_col] if row_col else []
    sized = docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), count_words(F.col(text_col)).alias("size"),
                        F.xxhash64(F.lit(seed), F.col(id_col)).alias("draw"), *keys)
    placed = running_totals(sized, ["source"], [F.col(c) for c in ("draw", "id", "size", *keys)], {"through": F.col("size")})
    totals = placed.groupBy("source").agg(F.max("through_total").alias("size")).collect()
    totals = sorted(totals, key=lambda r: (r["source"] is None, r["source"]))
    targets = share_budget([r["size"] for r in totals], [weights[i % len(weights)] for i in range(len(totals))], most_epochs)
    shares = docs.sparkSession.createDataFrame(
        [(row["source"], share) for row, share in zip(totals, targets)], "of string, target double")
    budget = F.round("target").cast("long")
    rest = budget - F.col("epochs") * F.col("through_total")
    last = F.least(F.greatest(rest - (F.col("through") - F.col("size")), F.lit(0)), F.col("size"))
    return (placed.join(F.broadcast(shares), F.col("source").eqNullSafe(F.col("of")))
            .withColumn("epochs", F.when(F.col("through_total") > 0, F.floor(budget / F.col("through_total"))).otherwise(0))
            .select(F.col("id").alias(id_col), "size", "source", F.col("through_total").alias("source_size"), "target",
                    (F.col("epochs") * F.col("size") + last).cast("long").alias("taken"), *keys))


def mixed_documents(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` as often as ``mix`` takes them, whole.

    A document taken in part stays if at least half of it is taken.  One without
    words costs no budget and stays once.  ``id_col`` must be unique and not null.
    """
    copies = F.when(F.col("size") == 0, 1).otherwise(F.round(F.col("taken") / F.col("size"))).cast("int")
    wanted = mix.select(F.col(id_col).alias("_id"), copies.alias("_copies")).where("_copies > 0")
    return (docs.join(wanted, docs[id_col] == wanted["_id"])
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns))
