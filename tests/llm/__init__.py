"""Tests for the operators that prepare training text. All texts, addresses and dialogues are synthetic."""
