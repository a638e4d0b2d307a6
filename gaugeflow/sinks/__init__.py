"""Output sinks: result tables, the point store, the message bus and text logs."""
