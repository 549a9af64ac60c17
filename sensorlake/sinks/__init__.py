"""Outputs: the point store table and the line-protocol export."""
