"""Writers: CSV folders or single CSV objects, and appends to database tables."""
