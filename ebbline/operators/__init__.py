"""DataFrame transformations, one module per subject area.

The data is skewed: one account, session id or page may hold a third of all rows. Operators
therefore aggregate first, and use plain joins and windows only at a grain where the calendar or the
page catalog bounds the rows per key. At finer grains they use ``skew.lookup`` and
``ordering.SkewAwareWindow``.
"""
