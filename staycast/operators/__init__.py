"""Generic DataFrame operators, parameterized by column so they work on any table."""
