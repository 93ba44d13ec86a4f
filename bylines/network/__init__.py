"""Co-author and citation network analysis for the alliance."""
