"""Generic DataFrame operators; none of them knows the app's schema."""
