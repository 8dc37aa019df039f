"""Staging plans: entity tables, analytics reports, checks and refresh jobs."""
