"""Generic DataFrame operators, independent of the payments and weather domains."""
