"""Writers: versioned dataset folders and keyed-table merges."""
