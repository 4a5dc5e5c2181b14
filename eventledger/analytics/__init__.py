"""Reports on protocol operations, liquidity and user activity."""
