"""Readers and writers: raw CSV snapshots, landed ZIP archives, storage figures."""
