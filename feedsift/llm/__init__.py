"""Text preprocessing for language model training.

Nothing else in the library depends on this package. Besides the library's own dependencies it
requires ``sentencepiece``, ``tokenizers`` and ``zstandard``.
"""
