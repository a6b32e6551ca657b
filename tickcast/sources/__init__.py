"""Readers with declared schemas, payload decoders and snapshot writers."""
