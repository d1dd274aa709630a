"""Byte-pair encoding (BPE) and decoding with pretrained vocabularies."""
