"""DataFrame transformations. None of them reads the system clock or a source path.

Operators group and join products on ``sku_key``, the trimmed and upper-cased SKU, and keep that
column in their results. Where a result also has ``sku``, it holds the raw SKU as entered.
"""
