"""Writers and matching readers for each export format."""
