"""Patient-flow analyses over the full history of stays in the silver table."""
