"""Read-only reports on the stored records."""
