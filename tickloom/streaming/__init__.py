"""Structured Streaming jobs that incrementally update features and monitors as ticks arrive.

Ticks can arrive days late and must never be dropped, so no job relies on a watermark. Each job
keeps its per-tick state in its own date-partitioned tables rather than in the state store. A
micro-batch then reads only the dates and time ranges it affects, and old dates add no overhead.
"""
