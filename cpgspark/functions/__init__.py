"""Reusable Column expressions; all run inside the JVM (no Python UDFs)."""

from cpgspark.functions.text import fold_width, norm_code, norm_text, squash_spaces
