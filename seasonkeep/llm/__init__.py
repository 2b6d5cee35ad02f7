"""Text corpus preprocessing for LLM training: filtering, deduplication and sequence packing.

Every operator takes a DataFrame with ``doc_id`` and ``text``. See ``corpus`` for how they handle
nulls, duplicate rows and extra columns. The rest of the library does not depend on this package.
"""

from seasonkeep.session import register_module_by_value

register_module_by_value(__name__)
