"""Column expressions: keys, codes, money, text and the trading calendar."""
