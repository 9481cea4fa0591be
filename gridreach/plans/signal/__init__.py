"""Maps and statistics of measured cellular signal."""
