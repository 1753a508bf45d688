"""File-to-file jobs. Each job publishes its output atomically and never modifies or deletes its input."""
