"""Structured Streaming jobs over the live rating messages.

Messages can be replayed and arrive out of order, and a watermark would silently drop some of them.
The jobs therefore persist their state in tables alongside their checkpoint. All writes are
idempotent, so they can be retried after a restart.
"""
