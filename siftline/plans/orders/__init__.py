"""Orders: validation of incoming data, three cleaning strategies, and the reports built on each."""
