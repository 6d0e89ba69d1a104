"""Byte-level byte-pair encoding (BPE) and decoding of entire tables."""
