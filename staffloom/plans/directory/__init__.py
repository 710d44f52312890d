"""Staff database queries: profiles, reverse phone lookup, contact lists and exports."""
