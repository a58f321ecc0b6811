"""Shared column expressions for money, sales measures and UTC calendar arithmetic."""
