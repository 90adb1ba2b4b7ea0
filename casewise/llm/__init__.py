"""Operators and jobs that turn a text corpus into language-model training data.

Nothing else in the library imports this subpackage.  Code that runs inside
Python tasks is pickled by value, so executors need no copy of the library.
"""

from casewise.functions.tasks import ship_with_tasks

ship_with_tasks(__name__)
