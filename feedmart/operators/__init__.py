"""Generic DataFrame operators. All are domain-independent and tolerate key skew."""
