"""Structured Streaming jobs: each keeps its result in a versioned store and its
progress in a streaming checkpoint, so a restart resumes where it stopped."""
