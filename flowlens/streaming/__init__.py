"""Flow files as they land: live jobs and their batch replay.

``jobs`` holds Structured Streaming jobs over a landing folder (one file per
trigger, a ten-minute watermark, checkpointed state).  ``replay`` computes,
in one batch job over the table of delivered lines, exactly what those jobs
leave behind, including which flows they drop as late.
"""
