"""Shared skew-resistant DataFrame operators that avoid concentrating a hot key in a single task."""
