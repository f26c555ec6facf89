"""Structured Streaming jobs that incrementally maintain a store's tables.

No job uses a watermark, so late data is never dropped. The final table contents do not depend on
arrival order, batch boundaries or restarts.
"""
