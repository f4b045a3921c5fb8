"""Operators that turn a text corpus into training data for language models.

Most take a DataFrame of documents and return it with columns added. An added column replaces any
existing column of the same name; all other columns pass through unchanged, regardless of name.
Duplicate rows produce identical results. Nothing else in the library depends on this package.
"""

from reqsync.task_files import register_module_by_value

register_module_by_value(__name__)
