"""Table readers and writers for exports, versioned stores, CSV datasets and scratch storage."""
