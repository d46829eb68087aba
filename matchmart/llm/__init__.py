"""Text corpus preprocessing for language model training: filtering, deduplication, search, tokenization and packing."""

from matchmart.session import register_module_by_value

register_module_by_value(__name__)
