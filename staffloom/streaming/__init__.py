"""Structured Streaming jobs that process the application's feeds as files arrive.

No job sets a watermark: late rows are never dropped, and redelivered rows count only once.
Each job can be stopped at any point and restarted from its checkpoint.
"""
