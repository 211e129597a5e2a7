"""Jobs that read topics or tables and write to sinks. Each reads back and returns its output."""
