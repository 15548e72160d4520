"""Tables updated incrementally from log streams.

Late rows are never dropped, so no watermarks are used. The final table is the same regardless of
micro-batch boundaries and arrival order.
"""
