"""Format conversations as training windows that fit a token budget, with a loss mask selecting assistant turns."""

from orderlake.llm.chat.audit import conversation_digests, read_turns
from orderlake.llm.chat.template import ChatTemplate
from orderlake.llm.chat.windows import format_windows

__all__ = ["ChatTemplate", "conversation_digests", "format_windows", "read_turns"]
