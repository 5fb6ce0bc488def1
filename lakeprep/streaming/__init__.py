"""Structured Streaming versions of the loads.

All queries are checkpointed, so a stopped query resumes after the last committed
batch with nothing lost or repeated.  Run them continuously with a processing-time
trigger, or once over everything pending with ``trigger(availableNow=True)``; a
run with nothing pending starts no batch.
"""
