"""Operators that prepare text corpora for training language models.

This package is optional: the rest of the library never imports it.
"""

from quotemill.session import register_module_by_value

register_module_by_value(__name__)
