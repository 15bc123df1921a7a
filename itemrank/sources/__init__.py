"""Data sources and sinks: text files, JSON messages, stored tables and search exports."""
