"""Operators that turn a raw text corpus into training data for language models.

Operators read only ``doc_id`` and ``text`` unless documented otherwise. Additional columns may have
any name: reports ignore them, and filters pass them through unchanged.
"""

from flagfall.llm.shipping import register_package_by_value

register_package_by_value()
