"""Output sinks. Streaming sinks return a `DataStreamWriter` for `Consumer.run` to start."""
