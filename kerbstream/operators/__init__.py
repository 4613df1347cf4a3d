"""DataFrame operators that stay parallel under heavy key skew.

Operators with a ``carry`` argument process a full table by default. When given a micro-batch's
``BatchState``, they resume from the state saved by the previous batch.
"""
