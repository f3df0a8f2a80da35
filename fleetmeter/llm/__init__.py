"""Training corpus preparation for language models.

Each module contains one DataFrame operator or shared helpers. ``jobs`` applies the operators to
the tables in a data directory. Nothing else in the library depends on this package.

All operators treat each row as a document: duplicate rows count separately, and ids may be null or
non-unique. Extra columns are never read, regardless of their names.
"""

from fleetmeter.session import register_pickle_by_value

register_pickle_by_value(__name__)
