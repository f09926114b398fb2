"""Inputs and outputs: explicit table schemas, readers, decoding of landed explorer
answers, landing of transfers, and publishing to a relational database."""
