"""Pluggable language models: prompts, call policies and the built-in implementations."""

from guildbook.models.base import CallPolicy, CircuitBreaker, Model, ModelUnavailable
from guildbook.models.chat import ChatModel
from guildbook.models.endpoint import hosted_model
from guildbook.models.keyword import KeywordModel
from guildbook.models.prompt import DEFAULT_PROMPT, Prompt
from guildbook.models.replay import ReplayModel

__all__ = [
    "DEFAULT_PROMPT",
    "CallPolicy",
    "ChatModel",
    "CircuitBreaker",
    "KeywordModel",
    "Model",
    "ModelUnavailable",
    "Prompt",
    "ReplayModel",
    "hosted_model",
]
