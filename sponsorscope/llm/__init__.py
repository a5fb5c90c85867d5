"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a DataFrame interface; ``jobs`` applies
them to the tables of a corpus folder. Code that runs on executors travels with
the tasks, so executors need only PySpark, numpy, pyarrow and the libraries an
operator names.
"""

from sponsorscope.functions.shipping import ship_with_tasks

ship_with_tasks(__name__)
