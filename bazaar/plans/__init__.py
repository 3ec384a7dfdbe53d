"""Mart definitions: staging, dimensions, facts and reports per domain."""
