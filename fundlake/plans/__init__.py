"""Resumable multi-step jobs that build and maintain stored tables."""
