"""DataFrame analyses over processed comments and topic records."""
