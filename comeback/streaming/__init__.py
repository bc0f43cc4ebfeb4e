"""Tables maintained incrementally by streaming jobs.

No job sets a watermark, because rows can arrive weeks late and must not be dropped. Final results do not depend on
arrival order, batch boundaries or restarts.
"""
