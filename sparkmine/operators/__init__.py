"""Composable operators over DataFrames."""
