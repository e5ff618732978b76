"""Jobs that modify the stored table. Each job publishes atomically."""
