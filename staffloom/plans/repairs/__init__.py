"""Optional post-migration repairs that restore data dropped by the strict migration rules."""
