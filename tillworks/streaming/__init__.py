"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Each job stores its checkpoint and tables in its target directory, so rerunning it with the same
directory resumes from the checkpoint. No job uses a watermark: corrections can arrive months late
and must still be applied, so results are independent of batch boundaries and delivery order.
"""
