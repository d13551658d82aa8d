"""Brute-force Python reference implementations that share no code or algorithms with the library."""
