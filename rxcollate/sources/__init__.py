"""Readers: the snapshot manifest, raw snapshot lines, archives and capture lists."""
