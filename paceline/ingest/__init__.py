"""Transform sync requests, API pages and source changes into typed rows ready to merge."""
