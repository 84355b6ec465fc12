"""Readers and writers. A path may be any URI that Hadoop file systems accept."""
