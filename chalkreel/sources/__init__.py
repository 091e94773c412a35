"""Readers and writers. Writers never delete or overwrite data: a rerun adds a new version alongside the old one."""
