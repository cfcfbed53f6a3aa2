"""Column expressions for account keys, date arithmetic, exact decimal arithmetic and recoding."""
