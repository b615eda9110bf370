"""Job output writers."""

__all__ = [
    
    
]
