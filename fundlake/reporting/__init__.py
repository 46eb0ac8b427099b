"""Report subscriptions, report content and report run monitoring."""
